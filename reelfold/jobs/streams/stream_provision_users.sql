SELECT * FROM {{provisioned_accounts}}
