-- uses: accounts
SELECT row_id, churn AS churn_mapped, churn_not_base,
    coalesce(attrition_flag IN ('Existing Customer', 'Attrited Customer'), false) AS is_mapped
FROM accounts
