"""Campaign audience analytics: acquisition, value, reach, overlap and linked accounts."""
