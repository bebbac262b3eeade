SELECT * FROM {{dispatch_feed}}
