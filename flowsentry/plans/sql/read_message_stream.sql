-- Every delivered record, repeats included: id, zone, record time and payload text.
SELECT msg_id, zone, ts, value FROM flow_messages
