SELECT review_id, product_id, rating FROM reviews WHERE rating < 1 OR rating > 5
