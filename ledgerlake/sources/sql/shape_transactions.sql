SELECT record_no, typed.* FROM {{typed_feed}} WHERE len(bad_fields) = 0
