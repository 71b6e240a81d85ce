SELECT DISTINCT p.seq, u.id AS user_id, u.is_admin,
       coalesce(u.created_seq = p.seq, false) AS created, coalesce(u.is_active, false) AS admitted
FROM login_profiles p
LEFT JOIN {{provisioned_accounts}} u ON u.email = p.email AND coalesce(u.created_seq <= p.seq, true)
