WITH labels AS (
    SELECT event_label, count(*) AS hit_count, instr(event_label, '=') AS cut,
           regexp_matches(event_label, '(?s)L.=') AS is_category,
           regexp_matches(event_label, '(?s)DEAL.*=') AS is_deal
    FROM flatten_hits
    WHERE contains(event_category, 'LANDINGS') AND event_label IS NOT NULL
    GROUP BY event_label
)
SELECT event_label,
       CASE WHEN is_category THEN 'L' || event_label[greatest(cut - 1, 1)] WHEN is_deal THEN 'DEAL' END AS kind,
       CASE WHEN is_category THEN event_label[cut + 1:] WHEN is_deal THEN event_label[cut + 4:] END
           AS target_text,
       try_cast(regexp_extract(target_text, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT) AS target_id,
       hit_count
FROM labels
