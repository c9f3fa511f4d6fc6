SELECT DISTINCT * FROM settings_saves WHERE can_manage AND token_ok
