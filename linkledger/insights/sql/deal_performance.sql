SELECT deal_id, d.site, touches, stale_touches,
       (SELECT count(DISTINCT order_id) FROM clean_orders o WHERE o.site = d.site AND list_contains(deals, deal_id))
           AS sold_orders,
       credited_orders, credited_usd, credited_usd::DOUBLE / nullif(budget_usd, 0)::DOUBLE AS return_on_budget
FROM deal_calendar d,
LATERAL (
    SELECT count(*) AS touches, count(*) FILTER (event_date < starts_on OR event_date > ends_on) AS stale_touches
    FROM landing_touches t WHERE t.site = d.site AND kind = 'DEAL' AND target_id = deal_id
),
LATERAL (
    SELECT count(*) AS credited_orders, coalesce(sum(value_usd), 0) AS credited_usd
    FROM single_credit_orders c WHERE c.site = d.site AND kind = 'DEAL' AND target_id = deal_id
)
