WITH projection AS ${purchase_projection}
FROM ${both_reports}
