-- uses: latest_accounts, newest_updates
SELECT customer_id, if(customer_id IN (SELECT customer_id FROM latest_accounts), 'updated', 'inserted') AS action,
    * EXCLUDE (customer_id, changed_at, received_at)
FROM newest_updates
UNION ALL BY NAME
SELECT 'kept' AS action, * EXCLUDE (row_id, churn, churn_not_base) FROM latest_accounts
ANTI JOIN newest_updates USING (customer_id)
