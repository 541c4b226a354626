SELECT * FROM {{replace_tail}}
