SELECT count(*) AS population FROM {{deferring_wells}}
