SELECT business_entity_id, email_address_id, email_address, modified_date FROM (
  SELECT *, row_number() OVER (PARTITION BY business_entity_id
            ORDER BY modified_date DESC, email_address ASC NULLS FIRST, email_address_id ASC) AS _rn
  FROM email_addresses) WHERE _rn = 1
