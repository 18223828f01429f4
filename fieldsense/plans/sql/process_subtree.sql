-- Depth-first pre-order walk of every process tree from its root, children by ascending pid.
WITH RECURSIVE walk(root_pid, pid, depth, path) AS (
  SELECT pid, pid, 0, [pid] FROM process_nodes WHERE parent_pid IS NULL
  UNION ALL
  SELECT w.root_pid, n.pid, w.depth + 1, list_append(w.path, n.pid)
  FROM walk w JOIN process_nodes n ON n.parent_pid = w.pid
  WHERE NOT list_contains(w.path, n.pid))
SELECT w.root_pid, w.pid, CAST(w.depth AS INTEGER) AS depth,
       row_number() OVER (PARTITION BY w.root_pid ORDER BY w.path) AS ord, w.path,
       repeat(' ', 5 * w.depth) || 'name: ' || n.name || ', pid: [' || CAST(w.pid AS VARCHAR) || '], state: '
       || CAST(n.state AS VARCHAR) AS line
FROM walk w JOIN process_nodes n ON n.pid = w.pid
