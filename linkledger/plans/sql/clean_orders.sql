SELECT * FROM (
    SELECT ord_order_id AS order_id, ord_created_dt AS order_date,
           regexp_replace(upper(sit_site_id), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS site,
           ord_pack_id AS pack_id, ord_item.id AS item_id, ord_item.qty AS quantity,
           ord_item.unit_price AS unit_price, ord_tgmv_flg AS tgmv_flag, cc_usd_ratio AS usd_ratio,
           ord_buyer.id AS buyer_id,
           ord_category.id_l1 AS l1_id, ord_category.name_l1 AS l1_name,
           ord_category.id_l2 AS l2_id, ord_category.name_l2 AS l2_name,
           ord_category.id_l3 AS l3_id, ord_category.name_l3 AS l3_name,
           ord_item.deals AS deals,
           if(tgmv_flag, round(quantity * unit_price * usd_ratio, 2), 0)::DECIMAL(38, 2) AS value_usd
    FROM shop_orders JOIN settings ON ord_created_dt BETWEEN first_day AND last_day
    WHERE (ord_item.supermarket_flg OR NOT supermarket_only) AND ord_status != 'cancelled'
) SEMI JOIN site_zones USING (site)
