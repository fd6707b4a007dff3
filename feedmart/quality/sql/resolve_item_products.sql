SELECT * FROM item_products
