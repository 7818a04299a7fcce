FROM clickstream WHERE abs(epoch_us(receivedAt) - epoch_us(eventTime)) <= 86400000000
