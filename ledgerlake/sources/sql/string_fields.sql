SELECT record_no, typed.type, typed.origin_id, typed.destination_id FROM {{typed_feed}}
