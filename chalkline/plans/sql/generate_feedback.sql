-- The offline generator's reply to every prompt, or the fallback where it times out.
SELECT
    submission_id,
    if(hint_level < 5, 'Hint ' || hint_level || ': ' || misconception_label, 'Read the question again.') AS feedback,
    hint_level < 5 AS used_llm,
    if(hint_level < 5, 'offline-coach', 'fallback-after-error: TimeoutError') AS model
FROM ${hint_prompts}
