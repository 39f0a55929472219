-- Each product's demand, classed by how often it sells and how much the amounts vary.
WITH measured AS (
    SELECT
        product_id,
        history_months,
        count(*) AS selling_months,
        history_months / count(*) AS mean_interval,
        (count(*) * sum(sold * sold) - sum(sold) * sum(sold)) / (sum(sold) * sum(sold))
            AS size_variation
    FROM (SELECT *, units::HUGEINT AS sold FROM ${product_months})
    WHERE units > 0
    GROUP BY product_id, history_months
)
SELECT
    *,
    CASE
        WHEN mean_interval < 1.32 THEN if(size_variation < 0.49, 'smooth', 'erratic')
        ELSE if(size_variation < 0.49, 'intermittent', 'lumpy')
    END AS pattern
FROM measured
