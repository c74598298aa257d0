SELECT * EXCLUDE last_row_no FROM purchase_edges
