WITH walked AS ${collapse_simultaneous_events}
FROM ${session_stack_walk}
