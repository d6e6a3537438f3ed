SELECT id, coin_api_id, action, action_time, notes
FROM coin_audit
QUALIFY row_number() OVER (ORDER BY action_time DESC NULLS LAST, id DESC) <= 20
