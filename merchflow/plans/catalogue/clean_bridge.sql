SELECT product_id, id_web FROM bridge
