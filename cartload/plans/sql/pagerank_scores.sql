-- Every node's score after twenty iterations, in the graph of purchases and in that of offers.
WITH RECURSIVE edges(graph, one, other) AS (
    SELECT 'purchases', 'Customer:' || customer_id, 'Product:' || product_id FROM purchase_edges
    UNION ALL
    SELECT 'offers', 'Seller:' || seller_id, 'Product:' || product_id FROM seller_offers
), arcs AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY graph, one) AS degree
    FROM (SELECT * FROM edges UNION ALL SELECT graph, other, one FROM edges)
), scores(iteration, graph, node, score) AS (
    SELECT DISTINCT 0, graph, one, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT iteration + 1, arcs.graph, other, 0.15 + 0.85 * sum(score / degree)
    FROM scores
    JOIN arcs ON arcs.graph = scores.graph AND one = node
    WHERE iteration < 20
    GROUP BY iteration, arcs.graph, other
)
SELECT graph, node, score FROM scores WHERE iteration = 20
