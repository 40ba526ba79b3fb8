WITH a AS (
  SELECT business_id, categories, CASE WHEN attributes IS NOT NULL AND json_valid(attributes) THEN attributes END AS j FROM businesses
), v AS (
  SELECT business_id, categories,
    nullif(json_extract_string(j, '$.RestaurantsPriceRange2'), 'None') AS price,
    nullif(json_extract_string(j, '$.WiFi'), 'None') AS wifi,
    nullif(json_extract_string(j, '$.Alcohol'), 'None') AS alcohol,
    nullif(json_extract_string(j, '$.GoodForKids'), 'None') AS kids,
    nullif(json_extract_string(j, '$.BusinessParking'), 'None') AS parking
  FROM a
)
SELECT business_id,
  CASE WHEN regexp_full_match(price, '-?[0-9]+') THEN TRY_CAST(price AS INTEGER) END AS price_range,
  regexp_replace(wifi, '^u?''(.*)''$', '\1') AS wifi,
  regexp_replace(alcohol, '^u?''(.*)''$', '\1') AS alcohol,
  CASE WHEN kids = 'True' THEN true WHEN kids = 'False' THEN false END AS good_for_kids,
  CASE regexp_extract(parking, '''garage''\s*:\s*(True|False|None)', 1) WHEN 'True' THEN true WHEN 'False' THEN false END AS parking_garage,
  CASE regexp_extract(parking, '''street''\s*:\s*(True|False|None)', 1) WHEN 'True' THEN true WHEN 'False' THEN false END AS parking_street,
  CASE regexp_extract(parking, '''lot''\s*:\s*(True|False|None)', 1) WHEN 'True' THEN true WHEN 'False' THEN false END AS parking_lot,
  list_filter(list_transform(string_split(coalesce(categories, ''), ','), lambda x: trim(x)), lambda x: x <> '') AS categories
FROM v
