-- uses: latest_accounts, newest_updates
-- Each customer's last row of the extract and newest update.
SELECT {'customer_id': customer_id, 'is_update': false} AS id, * FROM latest_accounts
UNION ALL BY NAME
SELECT {'customer_id': customer_id, 'is_update': true} AS id, * FROM newest_updates
