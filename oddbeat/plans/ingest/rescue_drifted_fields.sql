SELECT line_id, field, reason, raw_value FROM rescued_fields
