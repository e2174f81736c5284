SELECT *, rank() OVER (ORDER BY lifetime_spend DESC) AS spend_rank,
       (sum(lifetime_spend) OVER (ORDER BY lifetime_spend DESC))::DOUBLE
           / (sum(lifetime_spend) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT customer_id, lifetime_spend FROM ${customer_lifetime_spend})
WHERE customer_id IS NOT NULL AND lifetime_spend > 0
