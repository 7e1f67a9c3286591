SELECT DISTINCT typed.* FROM {{typed_feed}} WHERE len(bad_fields) = 0
