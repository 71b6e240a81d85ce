SELECT * FROM app_users WHERE id IN (SELECT lower(id) FROM login_profiles)
