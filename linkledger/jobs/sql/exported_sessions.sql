-- Each line of the session export with its status and, if that is 'loaded', its session.
WITH objects AS (
    SELECT line_id, line_text, try(if(json_type(line_text) = 'OBJECT', line_text::JSON, NULL)) AS doc
    FROM session_dump
), field_types(pattern, types) AS (VALUES
    ('full_visitor_id|session_date|site|business_unit', ['VARCHAR']),
    ('hits\[\]\.(event_info\.event_(category|action|label)|app_info\.app_name)', ['VARCHAR']),
    ('hits\[\]\.custom_dimensions\[\]\.dim_value', ['VARCHAR']),
    ('visit_start_time|hits\[\]\.(hit_time|custom_dimensions\[\]\.dim_index)', ['BIGINT', 'UBIGINT']),
    ('hits|hits\[\]\.custom_dimensions', ['ARRAY']),
    ('hits\[\](|\.event_info|\.app_info|\.custom_dimensions\[\])', ['OBJECT'])
), mistyped AS (
    SELECT DISTINCT line_id, true AS is_mistyped
    FROM objects, json_tree(doc) node
    JOIN field_types
      ON regexp_full_match(regexp_replace(replace(node.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g'), pattern)
    WHERE node.type != 'NULL'
      AND (NOT list_contains(types, node.type) OR node.type = 'UBIGINT' AND try_cast(node.value AS BIGINT) IS NULL)
)
SELECT line_id,
       CASE WHEN regexp_full_match(coalesce(line_text, ''), '[\t-\r ]*') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN is_mistyped IS NULL
             AND (doc ->> 'full_visitor_id') IS NOT NULL AND (doc ->> 'visit_start_time') IS NOT NULL
             AND strftime(try_cast(doc ->> 'session_date' AS DATE), '%Y-%m-%d') = (doc ->> 'session_date')
            THEN 'loaded'
            ELSE 'invalid' END AS status,
       unnest(from_json(if(status = 'loaded', doc, NULL), '{
           "full_visitor_id": "VARCHAR", "visit_start_time": "BIGINT", "session_date": "DATE",
           "site": "VARCHAR", "business_unit": "VARCHAR",
           "hits": [{
               "hit_time": "BIGINT",
               "event_info": {"event_category": "VARCHAR", "event_action": "VARCHAR", "event_label": "VARCHAR"},
               "app_info": {"app_name": "VARCHAR"},
               "custom_dimensions": [{"dim_index": "BIGINT", "dim_value": "VARCHAR"}]}]}'))
FROM objects LEFT JOIN mistyped USING (line_id)
