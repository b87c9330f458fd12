-- All user rows.
SELECT id, name FROM member_accounts
