-- Responses with their parsed body and what came of the call.
SELECT *,
       CASE WHEN json_valid(body) THEN body::JSON END AS document,
       CASE WHEN body IS NULL THEN 'no_answer'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(document, '$.data.current_condition[0]') = 'OBJECT' THEN 'ok'
            ELSE 'no_conditions' END AS outcome
FROM api_responses
