SELECT record_no, typed.step AS step, 'step' IN bad_fields AS is_bad FROM {{typed_feed}}
