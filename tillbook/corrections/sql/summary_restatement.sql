WITH sides AS (
    SELECT *, true AS is_before FROM ($latest_transactions)
    UNION ALL BY NAME
    SELECT *, false AS is_before FROM ($merge_corrections)
), figures AS (
    SELECT event_date, region, country, product_category, status,
        count(*) FILTER (is_before) AS count_before,
        count(*) FILTER (NOT is_before) AS count_after,
        sum(if(is_before, quantity, 0))::BIGINT AS units_before,
        sum(if(is_before, 0, quantity))::BIGINT AS units_after,
        round(sum(if(is_before, net_amount, 0)), 2) AS net_before,
        round(sum(if(is_before, 0, net_amount)), 2) AS net_after
    FROM sides
    WHERE isfinite(gross_amount)
    GROUP BY ALL
)
SELECT event_date, region, country, product_category, status,
    CASE 0 WHEN count_before THEN 'added' WHEN count_after THEN 'removed' ELSE 'changed' END
        AS change_kind,
    count_before, count_after, units_before, units_after, net_before, net_after
FROM figures
WHERE (count_before, units_before, net_before) <> (count_after, units_after, net_after)
