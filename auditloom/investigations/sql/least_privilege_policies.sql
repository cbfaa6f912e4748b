SELECT principal_arn, event_source, resources, string_agg(event_name, ',' ORDER BY event_name) AS actions,
       sum(uses)::BIGINT AS call_count, max(latest) AS last_used
FROM (SELECT principal_arn, event_source, event_name, count(*) AS uses, max(event_time) AS latest,
             if(bool_or(bucket = ''), '*', string_agg(DISTINCT bucket, ',' ORDER BY bucket)) AS resources
      FROM (SELECT *, coalesce(request ->> '$.bucketName', '') AS bucket,
                   CASE user_type WHEN 'IAMUser' THEN user_arn
                                  WHEN 'AssumedRole' THEN who ->> '$.sessionContext.sessionIssuer.arn' END AS principal_arn
            FROM calls)
      WHERE error_code IS NULL AND principal_arn <> '' AND event_source <> '' AND event_name <> '' GROUP BY ALL)
GROUP BY ALL
