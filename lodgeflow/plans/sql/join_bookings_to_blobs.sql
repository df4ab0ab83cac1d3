SELECT r.confirmation_number, r.chain_code AS record_chain_code, r.property_city, r.property_code, r.office_id,
       r.transaction_type, r.booking_code, r.product_code, r.rate_code, e.dcx_id, e.chain_code, e.sap_name,
       e.sap_type, e.sap_product, e.sign_value, e.generate_time
FROM records r JOIN events e ON r.confirmation_number = e.confirmation_number
