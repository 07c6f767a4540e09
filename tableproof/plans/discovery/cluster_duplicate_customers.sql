-- Two addresses match if they are equal around one hole, which covers one character or none.
WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address
    FROM retail_customers
    WHERE address SIMILAR TO '[^@]{6,64}@[^@]*'
), holes AS (
    SELECT customer_id, left(address, cut) AS head,
           unnest([substr(address, cut + 1), substr(address, cut + 2)]) AS tail
    FROM (SELECT *, unnest(range(instr(address, '@'))) AS cut FROM addresses)
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM holes AS a JOIN holes AS b USING (head, tail)
    WHERE contains(tail, '@') AND a.customer_id <> b.customer_id
), reachable AS (
    SELECT one AS customer_id, other AS reached FROM links
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
