from tastesync.cli import main

main()
