with arrivals as (
  select run_folder, 'stats_files' as input, file_mtime from stats_files
  union all
  select run_folder, 'demux_stats' as input, file_mtime from demux_stats
  union all
  select run_folder, 'quality_metrics' as input, file_mtime from quality_metrics
  union all
  select run_folder, 'top_unknown_barcodes' as input, file_mtime from top_unknown_barcodes
  union all
  select run_folder, 'sample_sheets' as input, file_mtime from sample_sheets
  union all
  select run_folder, 'index_summary' as input, file_mtime from index_summary
), folders as (
  select run_folder, bool_or(input = 'stats_files') as older, list(distinct input) as came from arrivals
  group by run_folder having bool_or(input <> 'sample_sheets')
), needs as (
  select *, case when older then ['stats_files', 'sample_sheets']
    else ['demux_stats', 'quality_metrics', 'top_unknown_barcodes', 'sample_sheets', 'index_summary'] end as needed from folders
), last_input as (
  select run_folder, max(first_time) as Ready_at
  from (select run_folder, input, min(file_mtime) as first_time from arrivals group by all) join needs using (run_folder)
  where list_contains(needed, input) group by run_folder
)
select run_folder, case when older then 'older' else 'newer' end as Software, list_filter(needed, lambda n: not list_contains(came, n)) as Missing,
  case when len(list_filter(needed, lambda n: not list_contains(came, n))) = 0 then Ready_at end as Ready_at
from needs join last_input using (run_folder)
