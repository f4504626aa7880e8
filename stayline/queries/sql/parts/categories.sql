SELECT unnest(['gender', 'education_level', 'marital_status', 'income_category', 'card_category']) AS feature
