SELECT event_label, n.platform, site, event_date,
       o.total_transactions_168 AS old_transactions, n.total_transactions_168 AS new_transactions,
       coalesce(o.tgmv_168, 0) AS old_tgmv, coalesce(n.tgmv_168, 0) AS new_tgmv,
       new_tgmv - old_tgmv AS tgmv_change
FROM ({last_weeks_report}) o JOIN ({daily_attribution_report}) n USING (event_label, site, event_date)
WHERE o.platform IS NOT DISTINCT FROM n.platform
  AND (old_transactions != new_transactions OR old_tgmv != new_tgmv)
