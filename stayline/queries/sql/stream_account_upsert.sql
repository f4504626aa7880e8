-- uses: newest_updates
SELECT customer_id, * EXCLUDE (customer_id, changed_at, received_at) FROM newest_updates
