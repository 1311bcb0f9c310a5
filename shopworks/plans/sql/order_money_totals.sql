SELECT sum(subtotal) AS sum_subtotal, sum(tax_amount) AS sum_tax_amount, sum(shipping_cost) AS sum_shipping_cost,
       sum(discount_amount) AS sum_discount_amount, sum(total_amount) AS sum_total_amount
FROM shop_orders
