"""The purchase and commerce graphs as node and edge tables, and the algorithms that run on them."""
