with lane_el as (
  select s.file_path, s.RunId, li, s.ConversionResults[li] as c
  from stats_files s, unnest(generate_series(1, len(s.ConversionResults))) as t(li)
), sample_el as (
  select l.file_path, l.RunId, l.li, si, l.c.LaneNumber as Lane, l.c.DemuxResults[si] as d
  from lane_el l, unnest(generate_series(1, coalesce(len(l.c.DemuxResults), 0))) as t(si)
  where l.c is not null
), samples as (
  select file_path, RunId, li, si, Lane, d.SampleId as Sample_ID, d.SampleName as Sample_Name,
    d.IndexMetrics[1].IndexSequence as Index_seq, d.NumberReads as Num_reads,
    d.IndexMetrics[1].MismatchCounts['0'] as Perfect_barcode,
    d.IndexMetrics[1].MismatchCounts['1'] as One_mismatch, d.Yield as Yield,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0))), 0)::bigint as Yield_q30,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0))), 0)::bigint as Qual_score_sum
  from sample_el where d is not null
), held as (
  select distinct s.RunId as Run, l.c.LaneNumber as Lane, s.run_folder, s.file_mtime from lane_el l join stats_files s using (file_path)
  where l.c.LaneNumber is not null
  union
  select distinct regexp_extract(run_folder, '^.*?/facility/seqdata/([^/]+)', 1), Lane, run_folder, file_mtime from demux_stats where Lane is not null
), reads as (
  select s.run_folder, x.Lane, x.Sample_ID, coalesce(sum(x.Num_reads), 0)::bigint as Reads, false as rest
  from samples x join stats_files s using (file_path) where x.Sample_ID is not null group by all
  union all
  select s.run_folder, l.c.LaneNumber, 'Undetermined', coalesce(sum(l.c.Undetermined.NumberReads), 0)::bigint, true
  from lane_el l join stats_files s using (file_path) where l.c.Undetermined is not null group by all
  union all
  select run_folder, Lane, SampleID, coalesce(sum(NumReads), 0)::bigint, SampleID = 'Undetermined'
  from (select distinct * from demux_stats) where SampleID is not null group by all
), sheet_lines as (
  select sheet_path, run_folder, i as pos, trim(l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line
  from (select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l,
               generate_subscripts(string_split(content, chr(10)), 1) as i from sample_sheets)
), sheet_marked as (
  select *, max(case when starts_with(line, '[') then pos end) over (partition by sheet_path order by pos rows between unbounded preceding and current row) as sec
  from sheet_lines
), sheet_secs as (
  select m.*, s.line as sec_line from sheet_marked m left join sheet_marked s on s.sheet_path = m.sheet_path and s.pos = m.sec
), sheet_cand as (
  select *, row_number() over (partition by sheet_path, sec order by pos) as k_in_sec
  from sheet_secs
  where line <> '' and not starts_with(line, '[')
    and (starts_with(sec_line, '[Data]') or starts_with(sec_line, '[data]') or starts_with(sec_line, '[BCLConvert_Data]'))
), sheet_rows_raw as (
  select r.sheet_path, r.run_folder, row_number() over (partition by r.sheet_path order by r.pos)::int as row_no,
    string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from sheet_cand r join sheet_cand h on h.sheet_path = r.sheet_path and h.sec = r.sec and h.k_in_sec = 1
  where r.k_in_sec > 1
), sheet_rows as (
  select sheet_path, run_folder, row_no,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name",
  list_contains(h, 'Lane') as has_lane, list_contains(h, 'index2') as has_index2
  from sheet_rows_raw
), sample_projects as (
  select distinct run_folder, Sample_ID, Sample_Project from sheet_rows where Sample_ID <> '' and Sample_Project <> ''
), newest as (
  select Run, Lane, last(run_folder order by file_mtime, run_folder) as run_folder from held group by Run, Lane
), delivered as (
  select coalesce(p.Sample_Project, 'UNKNOWN') as Sample_Project, n.Run, r.Sample_ID, r.Reads
  from newest n join reads r on r.run_folder = n.run_folder and r.Lane = n.Lane and not r.rest
  left join sample_projects p on p.run_folder = n.run_folder and p.Sample_ID = r.Sample_ID
), low as (
  select Sample_Project, count(*) filter (where Reads <= 500) as Low_samples
  from (select Sample_Project, Sample_ID, sum(Reads) as Reads from delivered group by all) group by all
)
select Sample_Project, count(distinct Run) as N_runs, count(distinct Sample_ID) as N_samples, sum(Reads)::bigint as Reads, any_value(Low_samples) as Low_samples
from delivered join low using (Sample_Project) group by Sample_Project
