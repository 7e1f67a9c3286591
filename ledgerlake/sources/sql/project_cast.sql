SELECT record_no, typed.*, len(bad_fields) > 0 AS is_bad FROM {{typed_feed}}
