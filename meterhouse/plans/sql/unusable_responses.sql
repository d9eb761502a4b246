-- uses: checked_responses
SELECT response_id, fetched_at, http_status, problem FROM checked_responses WHERE problem IS NOT NULL
