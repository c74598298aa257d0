SELECT edge_type, src, dst FROM commerce_graph_edges WHERE edge_type = 'SELLS'
UNION ALL
SELECT edge_type, dst, src FROM commerce_graph_edges WHERE edge_type = 'SELLS'
