-- uses: order_facts
SELECT * FROM order_facts WHERE order_status = 'delivered'
