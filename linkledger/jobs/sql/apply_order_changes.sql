SELECT ord_order_id, ord_created_dt, sit_site_id, ord_pack_id, ord_tgmv_flg, ord_status,
       ord_item.id AS item_id, ord_item.qty AS quantity, ord_item.unit_price AS unit_price,
       ord_buyer.id AS buyer_id, change_id
FROM changed_orders
