SELECT address_id, address, string_split(address, ' ')[-1] AS pin_code FROM bronze_address
