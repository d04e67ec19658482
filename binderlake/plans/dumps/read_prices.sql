-- uses: current_payloads
SELECT uuid, file_id, deliveries,
       CASE WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(payload, '$.paper') IS DISTINCT FROM 'OBJECT' THEN 'no_paper'
            ELSE 'ok' END AS status,
       list_sort([store[1] FOR store IN list_zip(json_keys(payload, '$.paper'), json_type(payload, '$.paper.*'))
                  IF store[2] = 'OBJECT']) AS stores
FROM current_payloads
