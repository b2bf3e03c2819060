-- Ready-topic messages that are valid UTF-8 'message_<name>' with a name free of white space
-- and control characters, with the name they announce.
WITH m AS (
  SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS text
  FROM load_messages WHERE topic = 'dl_table_ready'
)
SELECT "partition", "offset", "timestamp", substr(text, 9) AS table_name
FROM m
WHERE regexp_full_match(text, 'message_[^\x{0}-\x{20}\x{7F}-\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')
