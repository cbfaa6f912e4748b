SELECT field_name, field_position,
       CASE WHEN field_position = 3 THEN 'TIMESTAMP' WHEN field_position IN (2, 9, 10) THEN 'JSON' ELSE 'VARCHAR' END
           AS declared_type,
       true AS is_nullable, row_count, filled_count
FROM (SELECT unnest(['eventVersion', 'userIdentity', 'eventTime', 'eventSource', 'eventName', 'awsRegion',
                     'sourceIPAddress', 'userAgent', 'requestParameters', 'responseElements', 'requestID', 'eventID',
                     'eventType', 'recipientAccountId', 'sharedEventID', 'vpcEndpointId',
                     'eventCategory']) AS field_name,
             unnest(range(1, 18))::INT AS field_position, count(*) AS row_count,
             unnest([count(event_version), count(user_identity), count(event_time), count(event_source),
                     count(event_name), count(aws_region), count(source_ip_address), count(user_agent),
                     count(request_parameters), count(response_elements), count(request_id), count(event_id),
                     count(event_type), count(recipient_account_id), count(shared_event_id), count(vpc_endpoint_id),
                     count(event_category)]) AS filled_count
      FROM audit_records)
