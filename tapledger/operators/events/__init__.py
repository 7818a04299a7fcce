"""Transform raw app events into clicks: events enriched with campaign, channel and purchase ids."""
