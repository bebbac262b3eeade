SELECT * FROM {{inspection_age}} WHERE days_since_inspection > 60
