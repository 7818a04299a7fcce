FROM ${purchase_projection} WHERE isConfirmed
