SELECT DISTINCT pck_pack_id AS pack_id, pck_pack_purchase_id AS purchase_id
FROM cart_packs
JOIN settings ON pck_pack_date_created_dttm::DATE BETWEEN first_day AND last_day
SEMI JOIN clean_orders o ON o.pack_id = pck_pack_id
