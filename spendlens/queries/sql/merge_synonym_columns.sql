SELECT * FROM {{return_fields}}
