SELECT t_min, ns, event_type, op, lane, c FROM counts
