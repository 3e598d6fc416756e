-- Null-safe SHA-256 of each contract's project link, supplier link, value and status.
SELECT header_contract_clmdetails__id,
  sha256(
    CASE WHEN header_contract_clmdetails__project_id IS NULL THEN 'N'
         ELSE 'V' || octet_length(encode(header_contract_clmdetails__project_id)) || ':' || header_contract_clmdetails__project_id END ||
    CASE WHEN header_contract_clmdetails__supplier_id IS NULL THEN 'N'
         ELSE 'V' || octet_length(encode(header_contract_clmdetails__supplier_id)) || ':' || header_contract_clmdetails__supplier_id END ||
    CASE WHEN header_contract_clmdetails__value IS NULL THEN 'N'
         ELSE 'V' || octet_length(encode(CAST(header_contract_clmdetails__value AS VARCHAR))) || ':' || CAST(header_contract_clmdetails__value AS VARCHAR) END ||
    CASE WHEN header_contract_clmdetails__status IS NULL THEN 'N'
         ELSE 'V' || octet_length(encode(header_contract_clmdetails__status)) || ':' || header_contract_clmdetails__status END
  ) AS fingerprint
FROM contract_details
