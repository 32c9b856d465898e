-- uses: facts
SELECT * FROM facts WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
