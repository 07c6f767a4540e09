SELECT * FROM {{gen_dataset}}
