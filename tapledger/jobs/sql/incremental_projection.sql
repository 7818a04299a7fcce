FROM ${purchase_projection}
