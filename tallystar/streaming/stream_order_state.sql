SELECT * RENAME (ChangeID AS last_change_id) FROM changed_headers
