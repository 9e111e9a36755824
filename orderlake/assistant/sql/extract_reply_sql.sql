-- The statement and verdict of every reply.
SELECT reply_id, statement, verdict FROM ${guarded_replies}
