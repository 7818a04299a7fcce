WITH projection AS ${purchase_projection}
FROM ${ranked_channels}
